"""Tables that are updated incrementally as provider files arrive."""
