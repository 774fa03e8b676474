from placeflow.cli import main

raise SystemExit(main())
