"""Storage for job output as plain Parquet and text directories on the cluster's file system."""
