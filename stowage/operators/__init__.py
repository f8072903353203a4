"""DataFrame operators over inventories and request logs."""
