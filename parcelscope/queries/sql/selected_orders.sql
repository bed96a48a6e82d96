-- uses: labelled_orders
-- The orders that the dashboard shows while no filter is set.
SELECT * FROM labelled_orders
