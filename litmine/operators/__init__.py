"""DataFrame-to-DataFrame operators of the mining job."""
