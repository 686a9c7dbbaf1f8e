"""sources of yubinflow."""
