"""operators of yubinflow."""
