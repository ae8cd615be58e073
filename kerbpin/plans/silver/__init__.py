"""Silver-layer jobs that derive join keys and audit the normalization rules."""
