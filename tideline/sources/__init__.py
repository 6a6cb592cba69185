"""Sources: the storage listing of the log roots, log lines, and warehouse tables."""
