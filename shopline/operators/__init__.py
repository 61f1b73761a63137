"""Table-level operators: staging, marts, KPIs, events, quality, history and usage."""
