"""Sources: table scans, landed feed frames, topic records and kline pages."""
