"""The staging layer: raw orders, customers and payments cleaned, typed and joined."""
