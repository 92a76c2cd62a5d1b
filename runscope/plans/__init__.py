"""Reports over a folder of tables, one function per report, and the report job."""
