"""DataFrame -> DataFrame transforms.  None of them collects data to the driver."""
