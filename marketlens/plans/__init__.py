"""Jobs that compose the operators: the star as lazy plans, builds, merges and reports."""
