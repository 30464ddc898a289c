"""Player and map reports, report filters, and saved request processing."""
