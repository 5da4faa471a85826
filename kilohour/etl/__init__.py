"""ETL from raw feeds to the energy and weather tables, and the joined tables built from them."""
