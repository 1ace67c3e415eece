"""PII detection and masking with fixed patterns and a skip-chain CRF."""
