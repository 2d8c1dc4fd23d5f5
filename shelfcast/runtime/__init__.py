"""What every other layer runs on: the session, small control files and scratch tables."""
