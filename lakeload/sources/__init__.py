"""Sources: the landing listing, ZIP archives, delimited members, Parquet partitions and the catalog."""
