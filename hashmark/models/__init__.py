"""Fitted ratings and models: team strength, player effects, expected play outcomes and receiver archetypes."""
