SELECT driverId, name.givenName AS givenName, name.familyName AS familyName FROM raw_drivers
