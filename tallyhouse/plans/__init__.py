"""Multi-step pipelines that load entity files into logs and marts, and refresh the stored marts."""
