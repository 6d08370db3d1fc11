"""DataFrame -> DataFrame operators for weather payloads, runs, the observation
store, reports and channel analytics."""
