"""Sources and sinks: feed readers, text and JSON scans, workbooks and zones."""
