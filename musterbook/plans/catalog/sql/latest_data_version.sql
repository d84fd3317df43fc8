SELECT max(version) AS latest_data_version FROM snapshot_versions
