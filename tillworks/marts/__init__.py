"""The marts layer: customer RFM segments, sales summaries and the reports built on them."""
