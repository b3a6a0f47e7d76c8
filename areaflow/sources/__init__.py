"""Sources and sinks: stored tables, XML answers, CSV report lines, HTTP fetch, JDBC."""
