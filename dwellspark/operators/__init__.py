"""DataFrame-to-DataFrame operators of the dwell-time job."""
