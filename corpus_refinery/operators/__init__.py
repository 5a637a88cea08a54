"""DataFrame -> DataFrame operators of the curation lake."""
