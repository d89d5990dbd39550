"""Ready-to-run reports over a folder of input tables, with reference SQL beside them."""
