"""The sports model, its reports and the load jobs."""
