"""Jobs that connect operators to inputs and a warehouse, and the daily pipelines built from them."""
