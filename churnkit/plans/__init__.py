"""Jobs over an input folder: feature tables, single features, checks, training, models, refresh."""
