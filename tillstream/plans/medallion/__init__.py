"""Entry points for unattended pipelines, from raw landing data through bronze, silver and gold."""
