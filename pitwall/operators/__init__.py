"""DataFrame -> DataFrame operators over parsed race documents and telemetry."""
