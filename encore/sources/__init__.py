"""Sources: the staged tables and the raw JSON log and catalog loaders."""
