-- uses: stream_latest_review
SELECT order_id, review_score, review_ts FROM stream_latest_review
