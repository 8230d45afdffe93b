"""DataFrame transformations used by the jobs, independent of file paths and topics."""
