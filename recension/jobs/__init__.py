"""Jobs that read landing files or stored tables and publish their results to a warehouse."""
