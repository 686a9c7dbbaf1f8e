"""functions of yubinflow."""
