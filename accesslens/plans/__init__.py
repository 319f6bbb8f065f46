"""The two jobs as batch plans, their settings, and the command-line entry point."""
