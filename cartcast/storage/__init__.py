"""Storage for intermediate and persistent tables, as Parquet folders on the cluster's shared file system."""
