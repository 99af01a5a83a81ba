"""General DataFrame operators over keyed series: selection, fills, features, statistics."""
