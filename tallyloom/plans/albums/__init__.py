"""Music catalog pipeline: extract the albums of playlist artists and report album length trends."""
