"""Sources and sinks: labelled tables, dataset caches and image decoding."""
