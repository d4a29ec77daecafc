"""End-to-end jobs: layer refreshes, scoring presets and the registered queries."""
