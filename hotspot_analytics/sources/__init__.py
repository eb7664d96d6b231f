"""Reading tables and log files, and writing the store's tables and exports."""
