"""Sources and sinks: the weather service, its payloads, input tables, published tables and extracts."""
