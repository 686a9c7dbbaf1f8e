"""plans of yubinflow."""
