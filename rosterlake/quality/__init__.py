"""Data quality audits for the feeds, the message topic and the warehouse tables."""
