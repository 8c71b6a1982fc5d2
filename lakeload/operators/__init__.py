"""DataFrame-to-DataFrame operators: discovery, watermarks, routing, snapshots and key reads."""
