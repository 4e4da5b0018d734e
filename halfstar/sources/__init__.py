"""Input readers and atomic writers, so an interrupted job never publishes partial output."""
