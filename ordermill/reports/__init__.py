"""Business reports built on the fact table and the marts."""
