"""Multi-step pipelines that build and publish the mart end to end."""
