"""The semantic model: entities, cubes, hierarchies, named business states, and stock and price definitions."""
