"""Social graph: degrees, mutual friends, recommendations, triangles, communities, influence and reach."""
