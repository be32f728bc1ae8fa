"""Order-event streams: broker records → bronze → silver events → gold revenue
windows, plus batch reports over the same events and hourly operations."""
