"""Models of the measure engine: staging, marts, measures, reports and checks."""
