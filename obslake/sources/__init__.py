"""Sources: the raw zone (from the landing log or from files), tables and HTTP APIs."""
