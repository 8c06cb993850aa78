"""Jobs and reports: each function takes a session and the folder holding the tables
(``<dir>/<table>.parquet``) and returns its result as a DataFrame."""
