SELECT driverId, concat_ws(' ', name.givenName, name.familyName) AS driver_name FROM raw_drivers
