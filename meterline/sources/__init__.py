"""Sources and sinks: raw feed readers, landed CSV conversion and table writers."""
