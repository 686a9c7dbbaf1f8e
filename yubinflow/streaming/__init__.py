"""streaming of yubinflow."""
