"""Read-only reports on progress, deliveries, payloads, requests and logs."""
