"""DataFrame -> DataFrame operators shared by batch jobs, streams and tests."""
