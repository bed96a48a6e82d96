"""Write jobs: full warehouse loads, incremental updates and exports to external systems."""
