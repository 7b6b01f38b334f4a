"""Jobs: compositions of the operators over a feed directory, one per published table."""
