"""DataFrame -> DataFrame operators over events, requests, metrics and logs."""
