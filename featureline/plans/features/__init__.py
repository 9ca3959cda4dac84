"""Jobs that build the offline feature tables and refresh the online tables."""
